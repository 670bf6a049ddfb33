SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", "key", "value"
FROM change_messages WHERE topic IN ('banking.public.account', 'banking.public.transactions')
