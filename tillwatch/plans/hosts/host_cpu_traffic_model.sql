-- Each host's least-squares line of CPU load over traffic.
-- uses: host_hours
SELECT hostname, count(*) AS points, regr_slope(mean_cpu, traffic) AS slope,
       regr_intercept(mean_cpu, traffic) AS intercept,
       intercept + slope * 2 * max(traffic) AS cpu_at_double_peak
FROM (SELECT *, order_traffic + login_traffic AS traffic FROM host_hours)
GROUP BY hostname
HAVING count(*) >= 3 AND count(DISTINCT traffic) >= 2
