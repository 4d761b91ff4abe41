with recursive links (document, neighbour) as (
    select document, related_document from hot_ticket_table where related_document is not null
    union select related_document, document from hot_ticket_table where related_document is not null
), reached (document, member) as (
    select document, document from links
    union select reached.document, neighbour from reached join links on links.document = member
), changes as (
    select document, sum(if(side = 'old', tdam, -tdam)) <> 0 or sum(if(side = 'old', commission, -commission)) <> 0
               as differs
    from hot_ticket_table
    group by all
), members as (
    select document, min(member) as family, coalesce(any_value(differs), false) as changed
    from reached left join changes using (document)
    group by document
)
select document, family, count(*) over (partition by family) as family_size, changed,
       count(*) filter (changed) over (partition by family) as family_changed
from members
