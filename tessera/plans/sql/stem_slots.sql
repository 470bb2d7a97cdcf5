SELECT id, CAST(slot AS INTEGER) AS slot, role, stem_type, stem_filename FROM (
  SELECT id, 1 AS slot, 'original' AS role, split_part(payload.stem_1_type, ' (', 1) AS stem_type, payload.stem_1_filename AS stem_filename FROM track_points WHERE payload.stem_1_type IS NOT NULL AND payload.stem_1_type <> '' AND payload.stem_1_filename IS NOT NULL AND payload.stem_1_filename <> ''
  UNION ALL SELECT id, 1, 'donor', payload.stem_1_type, payload.stem_1_filename FROM track_points WHERE payload.stem_1_type IS NOT NULL AND payload.stem_1_type <> '' AND payload.stem_1_filename IS NOT NULL AND payload.stem_1_filename <> ''
  UNION ALL SELECT id, 2 AS slot, 'original' AS role, split_part(payload.stem_2_type, ' (', 1) AS stem_type, payload.stem_2_filename AS stem_filename FROM track_points WHERE payload.stem_2_type IS NOT NULL AND payload.stem_2_type <> '' AND payload.stem_2_filename IS NOT NULL AND payload.stem_2_filename <> ''
  UNION ALL SELECT id, 2, 'donor', payload.stem_2_type, payload.stem_2_filename FROM track_points WHERE payload.stem_2_type IS NOT NULL AND payload.stem_2_type <> '' AND payload.stem_2_filename IS NOT NULL AND payload.stem_2_filename <> ''
  UNION ALL SELECT id, 3 AS slot, 'original' AS role, split_part(payload.stem_3_type, ' (', 1) AS stem_type, payload.stem_3_filename AS stem_filename FROM track_points WHERE payload.stem_3_type IS NOT NULL AND payload.stem_3_type <> '' AND payload.stem_3_filename IS NOT NULL AND payload.stem_3_filename <> ''
  UNION ALL SELECT id, 3, 'donor', payload.stem_3_type, payload.stem_3_filename FROM track_points WHERE payload.stem_3_type IS NOT NULL AND payload.stem_3_type <> '' AND payload.stem_3_filename IS NOT NULL AND payload.stem_3_filename <> ''
  UNION ALL SELECT id, 4 AS slot, 'original' AS role, split_part(payload.stem_4_type, ' (', 1) AS stem_type, payload.stem_4_filename AS stem_filename FROM track_points WHERE payload.stem_4_type IS NOT NULL AND payload.stem_4_type <> '' AND payload.stem_4_filename IS NOT NULL AND payload.stem_4_filename <> ''
  UNION ALL SELECT id, 4, 'donor', payload.stem_4_type, payload.stem_4_filename FROM track_points WHERE payload.stem_4_type IS NOT NULL AND payload.stem_4_type <> '' AND payload.stem_4_filename IS NOT NULL AND payload.stem_4_filename <> ''
  UNION ALL SELECT id, 5 AS slot, 'original' AS role, split_part(payload.stem_5_type, ' (', 1) AS stem_type, payload.stem_5_filename AS stem_filename FROM track_points WHERE payload.stem_5_type IS NOT NULL AND payload.stem_5_type <> '' AND payload.stem_5_filename IS NOT NULL AND payload.stem_5_filename <> ''
  UNION ALL SELECT id, 5, 'donor', payload.stem_5_type, payload.stem_5_filename FROM track_points WHERE payload.stem_5_type IS NOT NULL AND payload.stem_5_type <> '' AND payload.stem_5_filename IS NOT NULL AND payload.stem_5_filename <> ''
  UNION ALL SELECT id, 6, 'donor', payload.stem_6_type, payload.stem_6_filename FROM track_points WHERE payload.stem_6_type IS NOT NULL AND payload.stem_6_type <> '' AND payload.stem_6_filename IS NOT NULL AND payload.stem_6_filename <> ''
  UNION ALL SELECT id, 7, 'donor', payload.stem_7_type, payload.stem_7_filename FROM track_points WHERE payload.stem_7_type IS NOT NULL AND payload.stem_7_type <> '' AND payload.stem_7_filename IS NOT NULL AND payload.stem_7_filename <> ''
)
