-- Returns fact.
SELECT * FROM fact_returns
