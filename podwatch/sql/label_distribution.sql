SELECT label, count(*) AS rows, sum(count(*)) OVER () AS total,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled_runs GROUP BY label
