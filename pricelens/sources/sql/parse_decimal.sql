-- needs: _series_fetch_once, _series_entries, _series_fetch_checks
SELECT e.valor_text, any_value(e.value) AS value, count(*) AS n_entries
FROM _series_entries e JOIN _series_fetch_checks k USING (fetch_id)
WHERE k.reason IS DISTINCT FROM 'failed'
GROUP BY e.valor_text
