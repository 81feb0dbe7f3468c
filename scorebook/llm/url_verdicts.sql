WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
), sites (domain, section, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
)
SELECT page_id, host, path, site.rule,
       coalesce(site.verdict, CASE WHEN regexp_matches(' ' || lower(address) || ' ',
           '[^a-z0-9](ads|adult|bets|betting|casino|pills|poker|porn|spam|viagra|xxx)[^a-z0-9]'
           || '|/(checkout|login|.*\.exe)[^a-z0-9]|/wp-admin/', 's')
           THEN 'block' ELSE 'allow' END) AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT domain || section AS rule, verdict FROM sites
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, section)
    ORDER BY length(rule) DESC LIMIT 1
) AS site ON true
