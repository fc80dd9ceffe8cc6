SELECT text AS Text, uid AS UID, coalesce(tags, '') AS Tags FROM comments
