-- Each distinct raw observation line once, all seven columns compared exactly.
SELECT DISTINCT series_id, year, period, value, footnote_codes, source_file, ingested_at FROM observations
