SELECT DISTINCT * FROM vm_info
