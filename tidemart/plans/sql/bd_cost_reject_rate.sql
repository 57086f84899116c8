-- uses: supplier_dim
-- Cost-review rejections over cost-reviewed BD products created month to date, per roster BD, team and overall.
with teams_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/bd_teams.xlsx' and sheet = 'teams'
),
teams_stop as (
    select min(row_no) as stop_row from teams_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
roster as (
    select cells[1] as team, cells[2] as bd from teams_rows, teams_stop
    where row_no >= 1 and (teams_stop.stop_row is null or row_no < teams_stop.stop_row)
),
per as (
    select s.bd_name as bd, count(*) filter (where p.status in (9, 10, 11, 12)) as cost_reviewed,
        count(*) filter (where p.status = 9) as rejected
    from products p left join supplier_dim s on s.supplier_id = cast(p.supplier_id as varchar)
    where p.by_anchor = 0 and p.created_at between timestamp '2024-06-01 00:00:00' and timestamp '2024-06-19 23:59:59.999999'
      and s.bd_name is not null
    group by 1
),
dense as (
    select r.team, r.bd, coalesce(p.cost_reviewed, 0) as cost_reviewed, coalesce(p.rejected, 0) as rejected
    from roster r left join per p on p.bd = r.bd
),
levels as (
    select 'bd' as level, team, bd, sum(cost_reviewed) as cost_reviewed, sum(rejected) as rejected from dense group by team, bd
    union all select 'team', team, null, sum(cost_reviewed), sum(rejected) from dense group by team
    union all select 'all', null, null, sum(cost_reviewed), sum(rejected) from dense
)
select *, case when cost_reviewed = 0 then null else cast(rejected as double) / cost_reviewed end as reject_rate from levels
