SELECT usage_rank, tag_id, tag_name, contacts_count, count(*) OVER () AS distinct_tags,
       sum(contacts_count) OVER ()::BIGINT AS attachments
FROM ($build_tag_taxonomy)
QUALIFY usage_rank <= 30
