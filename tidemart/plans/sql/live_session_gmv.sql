-- uses: order_fact, link_fact
-- Valid sales of linked items inside each planned live session, crew ids resolved to names.
with p_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/live_plans.xlsx' and sheet = 'plans'
),
p_stop as (
    select min(row_no) as stop_row from p_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
plans as (
    select row_no, try_strptime(trim(cells[1]), '%Y-%m-%d')::date as live_date, cells[2] as live_name,
        trim(cells[3]) as account_id,
        try_strptime(trim(nullif(nullif(cells[4], ''), '-')), '%Y-%m-%d %H:%M:%S') as start_time,
        try_strptime(trim(nullif(nullif(cells[5], ''), '-')), '%Y-%m-%d %H:%M:%S') as end_time,
        trim(cells[6]) as status, cells[7] as c1, cells[8] as c2, cells[9] as c3, cells[10] as c4,
        cells[11] as c5, cells[12] as c6
    from p_rows, p_stop where row_no >= 1 and (p_stop.stop_row is null or row_no < p_stop.stop_row)
),
sessions as (select * from plans where status = '1'),
sales as (
    select s.row_no, sum(f.order_trade_amount) as gmv, count(*) as n
    from sessions s join order_fact f on f.account_id = s.account_id
        and f.order_create_time >= s.start_time and f.order_create_time <= s.end_time
    where f.order_status <> 'invalid'
      and f.item_id in (select item_id from link_fact where link_status = 'approved' and item_id is not null)
    group by 1
),
crew as (
    select x.row_no, x.crew, string_agg(coalesce(u.name, t.tok), ',' order by x.pos) as names from (
        select row_no, crew, generate_subscripts(string_split(ids, ','), 1) as pos, unnest(string_split(ids, ',')) as raw
        from (select row_no, 'c1' as crew, c1 as ids from sessions union all select row_no, 'c2', c2 from sessions
              union all select row_no, 'c3', c3 from sessions union all select row_no, 'c4', c4 from sessions
              union all select row_no, 'c5', c5 from sessions union all select row_no, 'c6', c6 from sessions)
        where ids is not null) x
    cross join lateral (select trim(x.raw) as tok) t
    left join users u on cast(u.id as varchar) = t.tok
    where t.tok <> ''
    group by all
)
select s.live_date, s.live_name, s.account_id, s.start_time, s.end_time, coalesce(g.gmv, 0) as gmv,
    coalesce(g.n, 0) as order_number,
    (select names from crew where crew.row_no = s.row_no and crew = 'c1') as hosts,
    (select names from crew where crew.row_no = s.row_no and crew = 'c2') as assistants,
    (select names from crew where crew.row_no = s.row_no and crew = 'c3') as operators,
    (select names from crew where crew.row_no = s.row_no and crew = 'c4') as controllers,
    (select names from crew where crew.row_no = s.row_no and crew = 'c5') as camera,
    (select names from crew where crew.row_no = s.row_no and crew = 'c6') as support
from sessions s left join sales g on g.row_no = s.row_no
