WITH syntax AS (
    SELECT '[\t-\r\x{85}\p{Z}]' AS space, space || '*\n' || space || '*(.+?)(\n### |\z)' AS section,
           '^' || space || '+|' || space || '+$' AS padding
)
SELECT DISTINCT report_id,
       regexp_replace(regexp_extract(coalesce(body, ''), '(?ms)^### Domain name' || section, 1), padding, '', 'g')
       AS domain,
       regexp_replace(regexp_extract(coalesce(body, ''), '(?ms)^### Source list' || section, 1), padding, '', 'g')
       AS claimed_source
FROM reports, syntax
