WITH pieces AS (
    SELECT contact_id, date_added_utc, unnest(tags) AS piece, generate_subscripts(tags, 1) AS place
    FROM (SELECT *, string_split(tag_list, '|') AS tags FROM crm_contacts)
),
named AS (
    SELECT
        *,
        piece.regexp_replace('[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g')
             .regexp_replace('[\t\n\r]+', ' ', 'g')
             .nfc_normalize()
             .regexp_replace('[\pZ\x85]{2,}', ' ', 'g')
             .regexp_replace('\A[\pZ\x85]|[\pZ\x85]\z', '', 'g') AS spelling,
        trim(regexp_replace(lower(spelling), '[^\pL\pN]', '-', 'g'), '-') AS tag_id
    FROM pieces
)
SELECT
    tag_id,
    first(spelling ORDER BY contact_id, place) AS tag_name,
    count(*) AS contacts_count,
    min(date_added_utc) AS first_seen_at_utc,
    max(date_added_utc) AS last_seen_at_utc,
    row_number() OVER (ORDER BY count(*) DESC, tag_id) AS usage_rank
FROM named
WHERE tag_id <> '' AND lower(spelling) NOT IN ('none', 'null', 'nan', 'undefined')
GROUP BY tag_id
