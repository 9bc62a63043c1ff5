-- The matched lines on pc and iOS.
-- uses: matched_lines
SELECT * FROM matched_lines WHERE client IN ('pc', 'iOS')
