-- uses: contact_counts
WITH members AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS size FROM contact_counts QUALIFY size >= 5
)
SELECT a.src AS number_a, b.src AS number_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM members AS a JOIN members AS b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size
HAVING similarity >= 0.5
