WITH site_rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns AS (
    SELECT 'block' AS verdict, unnest(string_split(
        '^adult^ ^porn^ ^xxx^ ^escorts^ ^casino^ ^poker^ ^bets^ ^betting^ ^jackpot^ '
        || '^spam^ ^viagra^ ^cheap*pills^ ^payday*loan ^link*farm^ ||ads^ ||adserver^ /banners/ /click?*url= '
        || '/wp-admin/ /wp-login.php /login? /signin? /checkout/ ^add-to-cart= '
        || '.exe| .zip| .iso| .apk| .jpg| .png| .gif| .mp4| .css|', ' ')) AS pattern
    UNION ALL
    SELECT 'allow', unnest(['^adult-education^', '^adult-learning^', '^spam-filter'])
), expressions AS (
    SELECT *, regexp_escape(pattern).replace('\^', '([^a-z0-9]|^|$)').replace('\*', '.*')
        .replace('\|\|', '^([^/?]*\.)?').replace('\|', '$') AS regex
    FROM patterns
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^#]*)', 1) AS rest
    FROM pages
), judged AS (
    SELECT *,
        (SELECT max(struct_pack(size := length(r.host || r.path), verdict := r.verdict, name := r.host || r.path))
         FROM site_rules r
         WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS by_site,
        (SELECT max(struct_pack(size := length(e.pattern), verdict := e.verdict, name := e.pattern))
         FROM expressions e
         WHERE regexp_matches(p.host || p.rest, e.regex, 'is')) AS by_pattern
    FROM parts p
)
SELECT page_id, host, path, by_site.name AS rule, coalesce(by_site.verdict, by_pattern.verdict, 'allow') AS verdict,
    CASE WHEN by_site IS NULL THEN by_pattern.name END AS pattern
FROM judged
