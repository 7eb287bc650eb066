SELECT rating_status, count(*) AS records,
       if(rating_status = 'needs_review', 'imputed', rating_status) AS resolved
FROM cdr_history
GROUP BY ALL
