-- The unquoted fields of every CSV line but headers and blanks; null for a badly quoted line.
SELECT source, line_id, file_name, file_date,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''))
       END AS f
FROM (SELECT 'extract' AS source, * FROM subscription_lines
      UNION ALL
      SELECT 'tariff', * FROM tariff_lines)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
