-- Typed commission, remix and network export rows; the latest drop of an order wins.
with drops as (
    select file_path, sheet, row_no, cells, split_part(file_path, '/', 2) as export_kind,
        split_part(file_path, '/', 3) as account_id, split_part(file_path, '/', 4) as drop_day,
        split_part(file_path, '/', 5) as file_name
    from grid_rows
    where file_path like 'drops/%' and split_part(file_path, '/', 2) in ('commission', 'remix', 'network')
),
cells as (
    select d.export_kind, d.account_id, d.file_path, d.drop_day, d.file_name, d.row_no,
        d.cells[list_position(h.cells, 'Order ID')] as order_id,
        d.cells[list_position(h.cells, 'Author ID')] as author_id,
        d.cells[list_position(h.cells, 'Author Name')] as author_name,
        d.cells[list_position(h.cells, 'Network ID')] as network_id,
        d.cells[list_position(h.cells, 'Item ID')] as item_id,
        d.cells[list_position(h.cells, 'Estimated Income')] as income,
        d.cells[list_position(h.cells, 'Settlement Amount')] as settlement,
        d.cells[list_position(h.cells, 'Order Created')] as created
    from drops d join drops h on h.file_path = d.file_path and h.sheet = d.sheet and h.row_no = 0
    where d.row_no > 0
),
typed as (
    select export_kind,
        trim(case when order_id in ('', '-') then null else order_id end) as o_id,
        account_id,
        case when author_id in ('', '-') then null else author_id end as author_id,
        case when author_name in ('', '-') then null else author_name end as author_name,
        case when network_id in ('', '-') then null else network_id end as network_id,
        case when item_id in ('', '-') then null else item_id end as item_id,
        try_cast(trim(case when export_kind = 'commission' then nullif(nullif(income, ''), '-')
                           when export_kind = 'network' then nullif(nullif(settlement, ''), '-') end) as decimal(20, 5)) as amount,
        try_strptime(trim(case when created in ('', '-') then null else created end), '%Y-%m-%d %H:%M:%S') as order_create_time,
        file_path, drop_day, file_name, row_no
    from cells
)
select export_kind, o_id, account_id, author_id, author_name, network_id, item_id, amount, order_create_time, file_path
from typed
qualify row_number() over (partition by export_kind, o_id
    order by drop_day desc, file_name desc, file_path desc, row_no desc) = 1
