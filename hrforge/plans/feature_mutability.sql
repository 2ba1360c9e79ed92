-- Column tags of the feature contract, in contract order.
SELECT column_name, CAST(ordinal AS BIGINT) AS ordinal, spark_type, mutability, is_feature FROM (VALUES
  ('employee_id', 1, 'string', 'immutable', false),
  ('snapshot_date', 2, 'date', 'immutable', false),
  ('tenure_months', 3, 'bigint', 'slowly_mutable', true),
  ('performance_tier', 4, 'string', 'mutable', true),
  ('compa_ratio', 5, 'double', 'mutable', true),
  ('is_critical_role', 6, 'boolean', 'slowly_mutable', true),
  ('successor_count', 7, 'bigint', 'mutable', true),
  ('age_at_window_close', 8, 'bigint', 'immutable', true),
  ('gender', 9, 'string', 'immutable', true),
  ('enps', 10, 'bigint', 'mutable', true),
  ('engagement_score', 11, 'double', 'mutable', true),
  ('manager_relationship_score', 12, 'double', 'mutable', true),
  ('voluntary_exit_label', 13, 'boolean', 'label', false)
) v(column_name, ordinal, spark_type, mutability, is_feature)
