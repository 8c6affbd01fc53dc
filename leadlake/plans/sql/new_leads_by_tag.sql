SELECT row_number() OVER (ORDER BY count(*) DESC, tag_slug)::INTEGER AS tag_rank, tag_slug,
       count(*) AS new_leads
FROM ($build_contact_tags) tags
JOIN crm_contacts USING (contact_id)
WHERE date_added_utc >= $now - INTERVAL 7 DAY
GROUP BY tag_slug
QUALIFY tag_rank <= 15
