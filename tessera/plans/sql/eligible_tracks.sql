SELECT id, payload.key AS key, payload.tempo AS tempo FROM track_points
WHERE vector.audio IS NOT NULL AND len(vector.audio) > 0
  AND payload.key IS NOT NULL AND payload.key <> ''
  AND payload.tempo IS NOT NULL AND payload.tempo <> 0
  AND ((payload.stem_1_type IS NOT NULL AND payload.stem_1_type <> '' AND payload.stem_1_filename IS NOT NULL AND payload.stem_1_filename <> '') OR (payload.stem_2_type IS NOT NULL AND payload.stem_2_type <> '' AND payload.stem_2_filename IS NOT NULL AND payload.stem_2_filename <> '') OR (payload.stem_3_type IS NOT NULL AND payload.stem_3_type <> '' AND payload.stem_3_filename IS NOT NULL AND payload.stem_3_filename <> '') OR (payload.stem_4_type IS NOT NULL AND payload.stem_4_type <> '' AND payload.stem_4_filename IS NOT NULL AND payload.stem_4_filename <> '') OR (payload.stem_5_type IS NOT NULL AND payload.stem_5_type <> '' AND payload.stem_5_filename IS NOT NULL AND payload.stem_5_filename <> ''))
