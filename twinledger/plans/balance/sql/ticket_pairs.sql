select * exclude (o, n), n.orig_filename, n.bill_period, n.trnn, n.doc_num, n.trnc, n.sequence from paired_tickets
