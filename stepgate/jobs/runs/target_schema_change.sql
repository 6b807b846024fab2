SELECT district, tariff, count(*) AS "count" FROM meters GROUP BY ALL
