SELECT
    tag_slug,
    count(*) AS contacts,
    count(*) FILTER (engaged) AS engaged_contacts,
    count(*) FILTER (opened) AS opps_contacts,
    sum(wins)::BIGINT AS won_opps,
    sum(winnings)::DECIMAL(28, 2) AS won_value,
    100 * engaged_contacts / contacts AS engaged_pct,
    100 * won_opps / contacts AS win_pct
FROM ($build_contact_tags) tags
JOIN ($contact_outcomes) outcomes USING (contact_id)
GROUP BY tag_slug
