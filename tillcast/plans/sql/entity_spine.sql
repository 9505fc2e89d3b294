-- Distinct (store, event_timestamp) pairs of the feature log.
SELECT DISTINCT store, event_timestamp FROM feature_log
