SELECT g.group_id, p.topic, p.partition,
       max(o.committed_offset) AS committed_offset,
       make_timestamp(epoch_us(max(o.committed_at))) AS committed_at,
       count(*) FILTER (o.committed_offset IS NULL OR p."offset" >= o.committed_offset) AS unread_records,
       make_timestamp(epoch_us(min(p.timestamp) FILTER (o.committed_offset IS NULL OR p."offset" >= o.committed_offset))) AS oldest_unread_at
FROM order_changes p
CROSS JOIN (SELECT DISTINCT group_id FROM consumer_offsets) g
LEFT JOIN consumer_offsets o
  ON o.group_id = g.group_id AND o.topic = p.topic AND o.partition = p.partition
GROUP BY g.group_id, p.topic, p.partition
