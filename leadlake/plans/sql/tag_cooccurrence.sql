WITH tags AS ($build_contact_tags)
SELECT row_number() OVER (ORDER BY both_count DESC, tag_a, tag_b)::INTEGER AS pair_rank, *
FROM (
    SELECT tag_a, tag_b, count(*) AS both_count
    FROM tags one (contact_id, tag_a)
    JOIN tags other (contact_id, tag_b) USING (contact_id)
    GROUP BY ALL
)
WHERE tag_a < tag_b AND both_count >= 1000
QUALIFY pair_rank <= 15
