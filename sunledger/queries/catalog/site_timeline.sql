SELECT site_id, site_name,
       CASE WHEN regexp_full_match(online_since, '\d{4}-(0[1-9]|1[0-2])')
            THEN (online_since || '-01')::DATE END AS start_date,
       (DATE '2024-04-15' - start_date)::INT AS days_online,
       row_number() OVER (ORDER BY site_order, site_id) AS timeline_position
FROM sites WHERE files.production IS NOT NULL
