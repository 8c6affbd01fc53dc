SELECT message_type, sum(msgs)::BIGINT AS msgs FROM ($hourly_message_totals) GROUP BY message_type
