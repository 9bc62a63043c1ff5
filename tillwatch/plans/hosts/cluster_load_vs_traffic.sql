-- The cluster's hourly CPU load beside the traffic.
-- uses: host_hours
SELECT hour_start, count(*) AS hosts, avg(mean_cpu) AS cluster_cpu, max(top_cpu) AS peak_cpu,
       first(hostname ORDER BY top_cpu DESC, hostname) AS peak_host, order_traffic, login_traffic
FROM host_hours
GROUP BY ALL
