SELECT log_partition, log_offset, concat_ws(' ', event_ms, area, city, userid, adid) AS line FROM clicks
WHERE area <> '' AND city <> '' AND userid <> '' AND adid <> ''
  AND NOT contains(area, ' ') AND NOT contains(city, ' ') AND NOT contains(userid, ' ') AND NOT contains(adid, ' ')
