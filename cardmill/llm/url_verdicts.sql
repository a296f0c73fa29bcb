WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(regexp_replace(host, '(?s)^.*@', ''), '\.?(:\d*)?$', '') AS bare_host
    FROM pages
),
fits AS (
    SELECT *, ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path) AS as_written
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || bare_host, '.' || rule_host) AND starts_with(if(path = '', '/', path), rule_path)
)
SELECT page_id, host, path, if(as_written, rule_host || rule_path, NULL) AS rule, coalesce(verdict, 'allow') AS verdict
FROM fits
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(rule_host || rule_path) DESC) = 1
