SELECT * FROM enriched WHERE gsn_flag = 'GSN' AND hcn_crn_flag IN ('HCN', 'CRN')
