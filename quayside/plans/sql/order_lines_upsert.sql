-- One row per order line id: the row with the latest last_edited_when.
select * exclude (rn) from (
  select *, row_number() over (partition by order_line_id order by last_edited_when desc) as rn
  from (select distinct * from order_lines)
) where rn = 1
