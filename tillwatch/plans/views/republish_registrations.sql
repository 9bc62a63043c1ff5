-- Publishing the history and reading it back changes nothing.
-- uses: registration_history
SELECT * FROM registration_history
