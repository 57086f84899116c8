-- uses: daily_sales
-- Month-to-date final GMV against target per roster BD, team and overall.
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
t_rows as (
    select row_no, cells from grid_rows where file_path = 'sheets/bd_targets.xlsx' and sheet = 'bd'
),
t_stop as (
    select min(row_no) as stop_row from t_rows where row_no >= 1 and (cells[1] is null or cells[1] = '')
),
targets as (
    select cells[2] as bd, sum(coalesce(try_cast(trim(nullif(nullif(cells[3], ''), '-')) as decimal(20, 5)), 0)) as target
    from t_rows, t_stop where row_no >= 1 and (t_stop.stop_row is null or row_no < t_stop.stop_row)
      and cells[1] = '2024-06'
    group by 1
),
actual as (
    select bd_name as bd, sum(final_gmv) as actual from daily_sales
    where order_date between date '2024-06-01' and date '2024-06-19' and bd_name is not null group by 1
),
dense as (
    select r.team, r.bd, coalesce(a.actual, 0) as actual, coalesce(t.target, 0) as target
    from roster r left join actual a on a.bd = r.bd left join targets t on t.bd = r.bd
),
levels as (
    select 'bd' as level, team, bd, sum(actual) as actual, sum(target) as target from dense group by team, bd
    union all select 'team', team, null, sum(actual), sum(target) from dense group by team
    union all select 'all', null, null, sum(actual), sum(target) from dense
)
select *, case when target = 0 then null else cast(actual as double) / cast(target as double) end as attainment from levels
