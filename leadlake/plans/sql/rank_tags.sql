SELECT row_number() OVER (ORDER BY contacts DESC, tag_slug)::INTEGER AS tag_rank, *
FROM ($tag_engagement)
QUALIFY tag_rank <= 25
