-- INFO registrations on the day before the trial run date.
SELECT 20240313::BIGINT AS date, count(*) AS regCnt
FROM registrations
WHERE reg_time = '20240313' AND log_level = 'INFO'
