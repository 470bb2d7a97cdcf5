SELECT family AS from_family, 'Keys' AS to_family FROM family_matrix WHERE "Keys" = 'YES' UNION ALL SELECT family AS from_family, 'Chords' AS to_family FROM family_matrix WHERE "Chords" = 'YES' UNION ALL SELECT family AS from_family, 'Pad' AS to_family FROM family_matrix WHERE "Pad" = 'YES' UNION ALL SELECT family AS from_family, 'Lead' AS to_family FROM family_matrix WHERE "Lead" = 'YES' UNION ALL SELECT family AS from_family, 'Guitar' AS to_family FROM family_matrix WHERE "Guitar" = 'YES' UNION ALL SELECT family AS from_family, 'Bass' AS to_family FROM family_matrix WHERE "Bass" = 'YES' UNION ALL SELECT family AS from_family, 'Drums' AS to_family FROM family_matrix WHERE "Drums" = 'YES'
