-- Stops, restarts and repeats leave no trace.
SELECT * FROM ${backfill}
