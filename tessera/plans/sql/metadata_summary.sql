SELECT COUNT(*) AS track_count, COUNT(DISTINCT genre) AS genres, COUNT(DISTINCT mood) AS moods,
       COUNT(DISTINCT key) AS keys, MIN(tempo) AS min_tempo, MAX(tempo) AS max_tempo FROM (SELECT track_path, genre, mood, energy, key, tempo, audio_filename, folder, source FROM (
  SELECT 's3://stems/' || payload.folder || '/' || payload.audio_filename AS track_path,
         COALESCE(payload.genre, '') AS genre, COALESCE(payload.mood, '') AS mood,
         COALESCE(payload.energy, '') AS energy, COALESCE(payload.key, '') AS key, payload.tempo AS tempo,
         payload.audio_filename AS audio_filename, payload.folder AS folder,
         COALESCE(payload.source, 'catalog') AS source,
         ROW_NUMBER() OVER (PARTITION BY 's3://stems/' || payload.folder || '/' || payload.audio_filename ORDER BY id) AS rn
  FROM track_points
  WHERE payload.folder IS NOT NULL AND payload.folder <> '' AND payload.audio_filename IS NOT NULL AND payload.audio_filename <> ''
) WHERE rn = 1)
