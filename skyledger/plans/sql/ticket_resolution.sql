-- Support load and resolution time by severity and channel.
SELECT severity, channel, count(*) AS tickets, count(*) FILTER (WHERE status = 'Open') AS open_tickets,
  count(*) FILTER (WHERE status = 'Closed') AS closed_tickets,
  avg(CASE WHEN status = 'Closed' THEN resolution_hours END) AS avg_resolution_hours,
  count(*) FILTER (WHERE close_date < open_date) AS closed_before_opened
FROM support_tickets GROUP BY 1, 2
