select file_name, agent_code, section_name, if(n.trnc = 'CANX', 'cancelled', 'revived') as change,
       o.trnc as old_trnc, n.trnc as new_trnc, o.tdam - n.tdam as tdam_diff,
       o.remittance - n.remittance as remittance_diff
from hot_ticket_table o join hot_ticket_table n using (file_name, agent_code, section_name)
where o.side = 'old' and n.side = 'new' and (o.trnc = 'CANX') <> (n.trnc = 'CANX')
