-- The inclusive period of each request.
SELECT request_id, brand,
    CASE range_tab
        WHEN 'custom' THEN custom_start WHEN '30d' THEN viewed_on - 29 ELSE viewed_on - 6
    END AS period_start,
    CASE range_tab WHEN 'custom' THEN custom_end ELSE viewed_on END AS period_end
FROM dashboard_requests
