-- The bits of `choice` say which of the six items a pattern has.
with items as (
    select old_trans_seq, new_trans_seq,
           ['air_code=' || o.air_code, 'bsp_code=' || o.bsp_code, 'int_dom=' || o.int_dom, 'nrid=' || o.nrid,
            'sysprovider_code=' || o.sysprovider_code, 'trnc=' || o.trnc] as all_items
    from paired_tickets
), patterns as (
    select old_trans_seq, new_trans_seq, array_to_string(chosen, ' & ') as pattern,
           count(*) over (partition by pattern) as pairs
    from (select *, [all_items[k + 1] for k in range(6) if (choice >> k) & 1 = 1] as chosen
          from items, range(1, 64) choices (choice))
    where len(chosen) <= 3 and list_count(chosen) = len(chosen)
), measures as (
    select *, count(*) over (partition by measure) as all_differing, (select count(*) from items) as all_pairs
    from ticket_measure_diffs
)
select pattern, measure, pairs, count(*) as differing, differing / pairs as confidence,
       (differing * all_pairs) / (pairs * all_differing) as lift
from patterns join measures using (old_trans_seq, new_trans_seq)
group by pattern, measure, pairs, all_pairs, all_differing
having differing >= 3 and differing * 1000 >= all_pairs and differing * all_pairs >= 3 * pairs * all_differing
