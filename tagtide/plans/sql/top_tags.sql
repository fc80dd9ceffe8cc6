WITH long AS (SELECT DISTINCT run_id, round_id, uid, unnest(list_filter(list_transform(string_split(coalesce(tags, ''), ','), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '')) AS tag FROM round_labels),
c AS (SELECT run_id, round_id, tag, count(*)::BIGINT AS n_pos FROM long GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY run_id, round_id ORDER BY n_pos DESC, tag ASC))::INT AS rank FROM c)
SELECT run_id, round_id, tag, n_pos, rank FROM r WHERE rank <= 3
