-- Each message of the feed, as the copy that arrived first.
SELECT * EXCLUDE (feed_no), feed_no
FROM message_feed
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY feed_no) = 1
