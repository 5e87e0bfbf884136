-- Fragment: per distinct burst score, positives and negatives scoring at least that much.
{{burst_scores}},
per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM scored GROUP BY score),
steps AS (SELECT score, pos, neg,
                 sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
                 (SELECT sum(pos) FROM per) AS P, (SELECT sum(neg) FROM per) AS N FROM per)
