SELECT
    entity,
    count(DISTINCT extract_name) AS manifests,
    coalesce(max(extracted_at_utc), TIMESTAMPTZ '2024-01-30 06:30:00+00') AS since_utc,
    manifests = 0 AS is_fallback
FROM unnest(['Contacts', 'Conversations', 'ConversationMessages', 'Opportunities', 'Appointments'])
    entities (entity)
LEFT JOIN manifest_entries ON extract_name = entity OR starts_with(extract_name, entity || '_inc_')
GROUP BY entity
