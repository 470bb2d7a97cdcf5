SELECT stem_family, COUNT(*) AS occurrences FROM stem_family_map
WHERE stem_family IS NOT NULL AND stem_family NOT IN ('Keys', 'Bass', 'Drums', 'Guitar', 'Lead', 'Pad', 'Chords')
GROUP BY stem_family
