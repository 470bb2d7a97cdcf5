WITH cells AS (
  SELECT family, replacing_family, cell_value
  FROM (SELECT * FROM family_matrix) UNPIVOT INCLUDE NULLS (cell_value FOR replacing_family IN (Keys, Chords, Pad, Lead, Guitar, Bass, Drums))
)
SELECT family, replacing_family, 'bad_cell' AS issue, cell_value FROM cells
WHERE cell_value IS NULL OR cell_value NOT IN ('YES', 'NO')
UNION ALL
SELECT family, family, 'missing_column', NULL FROM family_matrix
WHERE family IS NULL OR family NOT IN ('Keys', 'Chords', 'Pad', 'Lead', 'Guitar', 'Bass', 'Drums')
