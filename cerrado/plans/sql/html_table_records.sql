WITH html AS (
  SELECT page_id, body FROM portal_pages WHERE status_code = 200 AND starts_with(content_type, 'text/html')),
tl AS (SELECT page_id, regexp_extract_all(body, '(?is)<table[^>]*>(.*?)</table>', 1) AS ts FROM html),
tables AS (SELECT page_id, unnest(ts) AS t, unnest(range(1, len(ts) + 1)) AS table_no FROM tl),
rl AS (SELECT page_id, table_no, regexp_extract_all(t, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS rs FROM tables),
rows_ AS (SELECT page_id, table_no, unnest(rs) AS r, unnest(range(0, len(rs))) AS rpos FROM rl),
cells AS (
  SELECT page_id, table_no, rpos, regexp_matches(r, '(?is)<th[\s>]') AS is_th,
    list_transform(regexp_extract_all(r, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1),
                   lambda x: trim(regexp_replace(x, '(?s)<[^>]*>', '', 'g'))) AS cs
  FROM rows_),
hdr AS (
  SELECT page_id, table_no, coalesce(min(rpos) FILTER (WHERE is_th), 0) AS hpos FROM cells GROUP BY page_id, table_no),
names AS (
  SELECT c.page_id, c.table_no, list_transform(c.cs, lambda x: lower(trim(x))) AS ns
  FROM cells c JOIN hdr h USING (page_id, table_no) WHERE c.rpos = h.hpos),
body AS (
  SELECT c.page_id, c.table_no, c.cs, row_number() OVER (PARTITION BY c.page_id, c.table_no ORDER BY c.rpos) AS row_no
  FROM cells c JOIN hdr h USING (page_id, table_no) WHERE c.rpos > h.hpos),
pairs AS (
  SELECT b.page_id, b.table_no, b.row_no, b.cs, n.ns, unnest(range(1, len(n.ns) + 1)) AS i
  FROM body b JOIN names n USING (page_id, table_no))
SELECT page_id, CAST(table_no AS INTEGER) AS table_no, CAST(row_no AS INTEGER) AS row_no, ns[i] AS campo, cs[i] AS valor
FROM pairs WHERE ns[i] <> ''
