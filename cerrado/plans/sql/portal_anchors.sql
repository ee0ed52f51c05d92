WITH html AS (
  SELECT page_id, url, body FROM portal_pages WHERE status_code = 200 AND starts_with(content_type, 'text/html')),
raw AS (
  SELECT page_id, url,
    unnest(regexp_extract_all(body, '(?is)<a\s[^>]*?href\s*=\s*(?:"[^"]*"|''[^'']*'')[^>]*>.*?</a>', 0)) AS a
  FROM html),
parsed AS (
  SELECT page_id, url,
    coalesce(nullif(regexp_extract(a, '(?is)href\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1), ''),
             regexp_extract(a, '(?is)href\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2)) AS href,
    trim(regexp_replace(regexp_replace(regexp_replace(a, '(?is)^<a\s[^>]*>', ''), '(?is)</a>$', ''),
                        '(?s)<[^>]*>', '', 'g')) AS text,
    regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)', 1) AS host
  FROM raw)
SELECT page_id, href, text,
  CASE WHEN starts_with(href, 'http') THEN href WHEN starts_with(href, '/') THEN host || href ELSE href END AS abs_url
FROM parsed
