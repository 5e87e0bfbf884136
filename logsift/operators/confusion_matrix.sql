-- Confusion counts of the proxy label against the verdict.
WITH {{proxy_confusion}}
SELECT tn, fp, fn, tp, [[tn, fp], [fn, tp]] AS matrix FROM conf
