-- The live registration documents and where they are filed.
-- uses: live_registrations
SELECT 'today_reg' AS metric, date AS day, format('{{"time":{},"date":{},"regCnt":{}}}', time, date, regCnt) AS document
FROM live_registrations
