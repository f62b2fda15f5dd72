SELECT DISTINCT ON (id_polygon) * FROM revision_states ORDER BY revised_at DESC, revision_id DESC
