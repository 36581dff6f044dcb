-- The six code lookups, trimmed, stacked into one table.
SELECT 'px_sector' AS lookup, trim(sector_code, ' ') AS code, trim(sector_name, ' ') AS label, trim(sort_sequence, ' ') AS sort_sequence FROM px_sector
UNION ALL SELECT 'px_measure', trim(measure_code, ' '), trim(measure_text, ' '), trim(sort_sequence, ' ') FROM px_measure
UNION ALL SELECT 'px_class', trim(class_code, ' '), trim(class_text, ' '), trim(sort_sequence, ' ') FROM px_class
UNION ALL SELECT 'px_duration', trim(duration_code, ' '), trim(duration_text, ' '), trim(sort_sequence, ' ') FROM px_duration
UNION ALL SELECT 'px_footnote', trim(footnote_code, ' '), trim(footnote_text, ' '), trim(sort_sequence, ' ') FROM px_footnote
UNION ALL SELECT 'px_seasonal', trim(Seasonal_code, ' '), trim(Seasonal_text, ' '), trim(sort_sequence, ' ') FROM px_seasonal
