WITH bridge AS ($build_contact_tags),
matched AS (
    SELECT contact_id, string_agg(tag_slug, '|' ORDER BY tag_slug) AS matched_tags
    FROM bridge
    WHERE tag_slug IN ('homeowner', 'follow up')
    GROUP BY contact_id
)
SELECT *
FROM ($activity_decay) JOIN matched USING (contact_id)
WHERE decay_bucket IN ('Cold', 'Dormant')
  AND contact_id NOT IN (SELECT contact_id FROM bridge WHERE tag_slug = 'do not call')
