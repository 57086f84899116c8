-- uses: order_fact, ingest_order_exports
-- Orders named in the remix export, with the export's account.
select f.*, e.account_id as remix_account_id
from order_fact f join ingest_order_exports e on e.o_id = f.o_id and e.export_kind = 'remix'
