-- uses: checked_rules
SELECT v.*, families[1] AS family, (
    SELECT min(e.seq) FROM checked_rules e
    WHERE e.status = 'accepted' AND e.origin = 'feed' AND (v.origin = 'snapshot' OR e.seq > v.seq)
        AND (e.source_table = v.source_table OR (e.acts_as = 'u' AND e.former_source = v.source_table))
) AS valid_to
FROM checked_rules v WHERE status = 'accepted' AND acts_as <> 'd'
