with reported as (
    select side, if(regexp_full_match(document, '[0-9]+'), document, '0')::bigint as document,
           sum(card_amount) as amount
    from hot_ticket_table
    group by all
), submitted as (
    select side, document, coalesce(sum(amount), 0) as amount from csi_payments group by all
)
select side, document,
       case when h.amount is null then 'not_in_hot' when c.amount is null then 'not_in_csi' else 'amount' end
           as problem,
       coalesce(h.amount, 0) as hot_amount, coalesce(c.amount, 0) as csi_amount, hot_amount - csi_amount as diff
from reported h full join submitted c using (side, document)
where document <> 0 and diff <> 0
