SELECT comment_key AS UID, text AS Text,
  concat_ws(', ', CASE WHEN coalesce(access_control, 0) <> 0 THEN 'access_control' END,
                  CASE WHEN coalesce(malware, 0) <> 0 THEN 'malware' END,
                  CASE WHEN coalesce(phishing, 0) <> 0 THEN 'phishing' END,
                  CASE WHEN coalesce(data_loss, 0) <> 0 THEN 'data_loss' END,
                  CASE WHEN coalesce(policy, 0) <> 0 THEN 'policy' END,
                  CASE WHEN coalesce(other, 0) <> 0 THEN 'other' END) AS Tags
FROM coded_wide
