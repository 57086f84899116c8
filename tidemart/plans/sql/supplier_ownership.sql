-- Ownership periods per supplier from the handover log plus the current owner.
with h as (
    select cast(try_cast(trim(content) as bigint) as varchar) as supplier_id, id, handoff_id, created_at
    from handovers
    where try_cast(trim(content) as bigint) is not null
),
numbered as (
    select *,
        row_number() over (partition by supplier_id order by created_at, id) as k,
        lag(created_at) over (partition by supplier_id order by created_at, id) as prev_at
    from h
),
closed as (
    select supplier_id, cast(k as integer) as period_no, cast(handoff_id as varchar) as bd_id,
        coalesce(cast(prev_at as date), date '2000-01-01') as start_date,
        cast(created_at as date) - 1 as end_date
    from numbered
),
last as (
    select supplier_id, count(*) as n, max(created_at) as last_at from h group by supplier_id
),
current_owner as (
    select cast(s.id as varchar) as supplier_id, cast(coalesce(l.n, 0) + 1 as integer) as period_no,
        cast(s.commerce as varchar) as bd_id,
        coalesce(cast(l.last_at as date), date '2000-01-01') as start_date, date '2099-12-31' as end_date
    from suppliers s left join last l on cast(s.id as varchar) = l.supplier_id
    where s.commerce is not null
)
select * from closed
union all
select * from current_owner
