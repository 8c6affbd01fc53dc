SELECT
    (SELECT count(*) FROM crm_contacts) AS contacts,
    (SELECT count(*) FROM crm_conversations) AS conversation_count,
    (SELECT count(*) FROM crm_messages) AS messages,
    count(*) AS opportunities,
    count(*) FILTER (lower(opp_status) = 'won') AS won,
    (SELECT count(*) FROM crm_contacts WHERE date_added_utc >= $now - INTERVAL 7 DAY) AS new_leads_7d
FROM crm_opportunities
