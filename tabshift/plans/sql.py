"""Shared SQL fragments for the DuckDB checks kept beside each job.

The jobs are Spark DataFrame code; these SQL texts state, for DuckDB over the
same tables, what some jobs return, and the tests compare the two.
"""

# Current record per passenger of either roster: the latest record, exact
# copies counted once; passengers whose different latest records tie, or who
# are in both rosters, are left out.
CURRENT_PASSENGERS_CTE = """
stacked AS (
  SELECT passenger_id, true AS is_labelled, survived, pclass, name, sex, age, sibsp, parch,
         ticket, fare, cabin, embarked, recorded_at
  FROM roster_labelled
  UNION ALL
  SELECT passenger_id, false AS is_labelled, CAST(NULL AS INTEGER) AS survived, pclass, name, sex,
         age, sibsp, parch, ticket, fare, cabin, embarked, recorded_at
  FROM roster_unlabelled
),
distinct_rows AS (SELECT DISTINCT * FROM stacked),
latest AS (
  SELECT passenger_id, max(recorded_at) AS latest, count(DISTINCT is_labelled) AS sources
  FROM distinct_rows GROUP BY passenger_id
),
top_rows AS (
  SELECT d.* FROM distinct_rows d JOIN latest l USING (passenger_id)
  WHERE d.recorded_at = l.latest AND l.sources = 1
),
passengers AS (
  SELECT * FROM top_rows
  WHERE passenger_id IN (SELECT passenger_id FROM top_rows GROUP BY passenger_id HAVING count(*) = 1)
)
"""

# Current record per passenger of the labelled roster alone.
CURRENT_LABELLED_CTE = """
distinct_rows AS (SELECT DISTINCT * FROM roster_labelled),
latest AS (SELECT passenger_id, max(recorded_at) AS latest FROM distinct_rows GROUP BY passenger_id),
top_rows AS (
  SELECT d.* FROM distinct_rows d JOIN latest l USING (passenger_id) WHERE d.recorded_at = l.latest
),
passengers AS (
  SELECT * FROM top_rows
  WHERE passenger_id IN (SELECT passenger_id FROM top_rows GROUP BY passenger_id HAVING count(*) = 1)
)
"""

# Ticket key: the run of digits at the very end of the ticket code.
TICKET_KEY_SQL = "regexp_extract(ticket, '([0-9]*)$', 1)"
